-- Billing rollup per (bill_no, product_code, mgmt_no), written independently
-- for DuckDB over the same tables, as a check of the Spark job.
WITH eligible AS (
  SELECT l.*, h.last_pay_date AS h_pay, h.last_receipt_date AS h_receipt,
         coalesce(l.last_receipt_date <> DATE '0606-06-06', false) AS received
  FROM bill_lines l
  JOIN bill_headers h ON h.bill_no = l.bill_no
  WHERE l.deleted = 0 AND l.detail_code = '00'
    AND EXISTS (SELECT 1 FROM credit_lines c
                WHERE c.bill_no = l.bill_no AND c.product_code = l.product_code
                  AND c.mgmt_no = l.mgmt_no AND c.detail_code = l.detail_code
                  AND c.deleted = 0 AND c.bill_code = '00')
), flagged AS (
  SELECT *, coalesce(pay_date <= h_pay, false) OR received AS due,
         coalesce(pay_date <= h_receipt, false) OR received AS receipt_ok
  FROM eligible
), grouped AS (
  SELECT bill_no, product_code, mgmt_no,
         max(customer_no) AS customer_no, max(member_no) AS member_no,
         max(CASE WHEN (CASE WHEN substr(product_code, 1, 1) IN ('2', '7', '8') THEN due
                             ELSE coalesce(paid = 1 OR installment_no <> 0, false) END)
                  THEN installment_no ELSE 0 END) AS last_installment,
         max(months) AS max_months, count(months) AS cnt_months,
         max(paid) AS max_paid, sum(paid) AS sum_paid,
         sum(CASE WHEN receipt_ok THEN paid END) AS sum_paid_receipt,
         min(CASE WHEN due THEN hold_code ELSE 'Z' END) AS hold_code
  FROM flagged GROUP BY bill_no, product_code, mgmt_no
)
SELECT bill_no, product_code, mgmt_no, customer_no, member_no,
       CAST(last_installment AS BIGINT) AS last_installment,
       CAST(CASE WHEN coalesce(max_months = 0 AND cnt_months = 1, false) THEN max_paid
                 WHEN coalesce(cnt_months >= 1 AND cnt_months = sum_paid, false) THEN max_paid
                 WHEN coalesce(max_months = sum_paid_receipt, false) THEN 1
                 ELSE 0 END AS INTEGER) AS paid_off,
       hold_code
FROM grouped
