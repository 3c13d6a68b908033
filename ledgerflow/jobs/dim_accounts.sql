SELECT account_id, account_name, industry, company_size, country, created_at, updated_at FROM accounts
