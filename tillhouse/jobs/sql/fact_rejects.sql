-- The items that give no line.
-- uses: item_outcomes
SELECT line_no, order_id, order_item_id, product_id, seller_id, price, reason
FROM item_outcomes
WHERE reason IS NOT NULL
