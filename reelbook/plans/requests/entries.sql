-- The stored entries without repeated rows.
SELECT DISTINCT * FROM collection_items
