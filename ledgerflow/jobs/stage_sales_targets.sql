SELECT target_id, sales_rep_id, target_month, target_revenue, target_new_customers, created_at FROM sales_targets
