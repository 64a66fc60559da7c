-- The five notes on the largest categories.
-- uses: annotated_categories
SELECT product_category_name_english, total_revenue, total_orders, late_delivery_rate, average_review_score,
       business_recommendation, risk_or_challenge
FROM annotated_categories
ORDER BY total_revenue DESC, product_category_name_english, product_category_name, search_query
LIMIT 5
