-- The hundred worst delays.
-- uses: described_lines
SELECT order_id, order_item_id, seller_id, seller_state, delay_days, total_item_value, review_score
FROM described_lines
WHERE is_late AND order_status IN ('delivered', 'shipped') AND total_item_value IS NOT NULL
ORDER BY delay_days DESC, order_id, order_item_id
LIMIT 100
