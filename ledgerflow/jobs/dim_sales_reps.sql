SELECT sales_rep_id, sales_rep_name, team, region, hire_date, is_active FROM sales_reps
