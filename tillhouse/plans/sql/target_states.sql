-- The five states to research.
-- uses: state_figures
SELECT * FROM state_figures WHERE customer_state IS NOT NULL ORDER BY total_revenue DESC, customer_state LIMIT 5
