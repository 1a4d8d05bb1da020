SELECT * FROM invoice_lines WHERE CustomerID IS NOT NULL
