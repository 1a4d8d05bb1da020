SELECT * FROM invoice_lines
WHERE Quantity IS NOT NULL AND Quantity <> 0 AND UnitPrice IS NOT NULL AND NOT isnan(UnitPrice) AND UnitPrice > 0
