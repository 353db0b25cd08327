-- Discount amount and flag for every payment row.
SELECT line_no, msno, plan_list_price - actual_amount_paid AS discount_amount,
       CASE WHEN plan_list_price - actual_amount_paid > 0 THEN 1 ELSE 0 END AS has_discount
FROM transactions
