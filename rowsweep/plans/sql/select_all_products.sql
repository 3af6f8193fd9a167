-- Every product with an article number.
SELECT article_number AS key, id FROM catalog_items WHERE article_number IS NOT NULL
