-- Each product with its translated category and the name that sales reports show.
SELECT product_id, product_category_name, product_category_name_english,
       coalesce(override, product_category_name_english) AS display_name
FROM products
LEFT JOIN category_translation USING (product_category_name)
LEFT JOIN (VALUES
    ('pc_gamer', 'pc_gamer'),
    ('portateis_cozinha_e_preparadores_de_alimentos', 'kitchen portals and food preparators')
) AS overrides (product_category_name, override) USING (product_category_name)
