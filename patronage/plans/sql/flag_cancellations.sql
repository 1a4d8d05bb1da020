SELECT InvoiceNo, CustomerID, Quantity, coalesce(starts_with(InvoiceNo, 'C'), false) AS is_cancelled
FROM invoice_lines
