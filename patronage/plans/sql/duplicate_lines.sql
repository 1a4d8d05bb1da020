SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       count(*) AS copies, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM invoice_lines
GROUP BY ALL
HAVING count(*) >= 2
