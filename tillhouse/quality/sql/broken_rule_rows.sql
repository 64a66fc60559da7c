-- The key of each row that breaks a rule, once per rule. Input can break only these rules.
-- uses: fact_order_items, dim_customer, dim_seller, dim_geolocation, dim_payment_summary, dim_review
WITH checked(table_name, offender, rules) AS (
    SELECT 'dim_geolocation', json_object('zip_code_prefix', zip_code_prefix), [('state', 'length', length(state) > 2)]
    FROM dim_geolocation
    UNION ALL
    SELECT 'dim_customer', json_object('customer_id', customer_id), [
        ('customer_unique_id', 'not_null', customer_unique_id IS NULL),
        ('customer_state', 'length', length(customer_state) > 2)]
    FROM dim_customer
    UNION ALL
    SELECT 'dim_seller', json_object('seller_id', seller_id), [('seller_state', 'length', length(seller_state) > 2)]
    FROM dim_seller
    UNION ALL
    SELECT 'dim_payment_summary', json_object('order_id', order_id), [
        ('max_payment_installments', 'non_negative', max_payment_installments < 0),
        ('total_payment_value', 'non_negative', total_payment_value < 0)]
    FROM dim_payment_summary
    UNION ALL
    SELECT 'dim_review', json_object('order_id', order_id),
           [('review_score', 'range', review_score NOT BETWEEN 1 AND 5)]
    FROM dim_review
    UNION ALL
    SELECT 'fact_order_items', json_object('order_id', order_id, 'order_item_id', order_item_id), [
        ('order_status', 'not_null', order_status IS NULL),
        ('shipping_limit_date', 'not_null', shipping_limit_date IS NULL),
        ('product_revenue', 'not_null', product_revenue IS NULL),
        ('freight_value', 'not_null', freight_value IS NULL),
        ('total_item_value', 'not_null', total_item_value IS NULL),
        ('product_revenue', 'non_negative', product_revenue < 0),
        ('freight_value', 'non_negative', freight_value < 0),
        ('total_item_value', 'non_negative', total_item_value < 0)]
    FROM fact_order_items
)
SELECT table_name, rule[1] AS column_name, rule[2] AS rule_name, offender::VARCHAR AS offender
FROM (SELECT *, unnest(rules) AS rule FROM checked)
WHERE rule[3]
