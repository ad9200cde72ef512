-- Every stored user, unchanged.
SELECT id, name, email FROM user_accounts
