SELECT plan_id, plan_name, billing_interval, CAST(monthly_price AS DECIMAL(12,2)) AS monthly_price, currency, is_active FROM plans
