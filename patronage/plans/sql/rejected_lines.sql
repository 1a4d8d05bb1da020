SELECT * FROM (
    SELECT *, CASE WHEN CustomerID IS NULL THEN 'no_customer'
                   WHEN Quantity IS NULL OR Quantity = 0 THEN 'bad_quantity'
                   WHEN UnitPrice IS NULL OR isnan(UnitPrice) OR UnitPrice <= 0 THEN 'bad_price' END AS reject_reason
    FROM invoice_lines
) WHERE reject_reason IS NOT NULL
