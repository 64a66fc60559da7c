-- One row per product.
SELECT product_id, coalesce(p.product_category_name, 'unknown') AS product_category_name,
       coalesce(t.product_category_name_english, 'unknown') AS product_category_name_english,
       product_name_lenght AS product_name_length, product_description_lenght AS product_description_length,
       product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm,
       try_cast(product_length_cm::DECIMAL(24,2) * product_height_cm * product_width_cm AS DECIMAL(18,2))
           AS product_volume_cm3
FROM raw_products p
LEFT JOIN raw_category_translation t
    ON coalesce(t.product_category_name, 'unknown') = coalesce(p.product_category_name, 'unknown')
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY p.line_no, t.line_no) = 1
