-- Live billable lines without a header or live credit key, per group, for DuckDB.
WITH live AS (SELECT * FROM bill_lines WHERE deleted = 0 AND detail_code = '00'),
flag AS (
  SELECT l.bill_no, l.product_code, l.mgmt_no,
    NOT EXISTS (SELECT 1 FROM bill_headers h WHERE h.bill_no = l.bill_no) AS no_h,
    NOT EXISTS (SELECT 1 FROM credit_lines c WHERE c.bill_no = l.bill_no AND c.product_code = l.product_code
                AND c.mgmt_no = l.mgmt_no AND c.detail_code = l.detail_code AND c.deleted = 0 AND c.bill_code = '00') AS no_c
  FROM live l
)
SELECT bill_no, product_code, mgmt_no, count(*) AS lines,
       max(CASE WHEN no_h AND no_c THEN 'both' WHEN no_h THEN 'no_header' ELSE 'no_credit' END) AS reason
FROM flag WHERE no_h OR no_c GROUP BY bill_no, product_code, mgmt_no
