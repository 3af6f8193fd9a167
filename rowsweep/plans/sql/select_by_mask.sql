-- Products whose article number contains the mask XSV_.
SELECT article_number AS key, id FROM catalog_items WHERE article_number LIKE '%XSV_%'
