SELECT customer_id, arm FROM balanced_members
