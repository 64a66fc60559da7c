-- One summary of payments per order.
-- uses: cleaned_spellings
WITH payments AS (
    SELECT p.*, name AS kind FROM raw_order_payments p LEFT JOIN cleaned_spellings ON raw = payment_type
), dominant AS (
    SELECT order_id, kind AS main_kind FROM payments WHERE kind IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY sum(coalesce(payment_value, 0)) DESC, count(*) DESC, kind) = 1
)
SELECT order_id, count(payment_sequential) AS payment_count, count(DISTINCT kind) AS payment_type_count,
       coalesce(min(main_kind), 'missing') AS primary_payment_type,
       coalesce(max(payment_installments), 0) AS max_payment_installments,
       coalesce(sum(payment_value), 0) AS total_payment_value,
       count(*) FILTER (kind = 'voucher') > 0 AS has_voucher,
       count(*) FILTER (kind = 'credit_card') > 0 AS has_credit_card,
       count(*) FILTER (kind = 'boleto') > 0 AS has_boleto,
       count(*) FILTER (kind = 'debit_card') > 0 AS has_debit_card
FROM raw_orders LEFT JOIN payments USING (order_id) LEFT JOIN dominant USING (order_id)
GROUP BY order_id
