SELECT InvoiceNo, CustomerID, InvoiceDate, Quantity, UnitPrice,
       Quantity * UnitPrice AS line_revenue,
       greatest(Quantity * UnitPrice, 0.0) AS gross_revenue,
       greatest(-(Quantity * UnitPrice), 0.0) AS return_revenue,
       Quantity * UnitPrice AS net_revenue
FROM invoice_lines
WHERE Quantity IS NOT NULL AND Quantity <> 0 AND UnitPrice IS NOT NULL AND NOT isnan(UnitPrice) AND UnitPrice > 0
