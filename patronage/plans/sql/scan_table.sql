SELECT InvoiceNo, CustomerID, InvoiceDate, Quantity, UnitPrice FROM invoice_lines
