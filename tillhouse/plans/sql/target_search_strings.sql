-- The search text of each target.
-- uses: target_categories, target_states, target_delivery_risk
SELECT 'product_category_market' AS intelligence_track,
       row_number() OVER (ORDER BY total_revenue DESC, product_category_name_english, product_category_name)::INT
           AS target_no,
       product_category_name_english AS entity_value,
       printf('Brazil e-commerce trends %s marketplace Pix social commerce 2026', entity_value) AS search_query
FROM target_categories
UNION ALL
SELECT 'geographic_logistics', row_number() OVER (ORDER BY total_revenue DESC, customer_state)::INT, customer_state,
       printf('Brazil e-commerce logistics delivery trends %s marketplace fulfillment 2026', customer_state)
FROM target_states
UNION ALL
SELECT 'delivery_customer_experience',
       row_number() OVER (ORDER BY late_delivery_rate DESC, total_revenue DESC, product_category_name_english,
                                   product_category_name)::INT,
       product_category_name_english,
       printf('Brazil e-commerce late delivery customer satisfaction %s best practices', product_category_name_english)
FROM target_delivery_risk
