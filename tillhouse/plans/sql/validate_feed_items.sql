-- The verdict on each feed item.
-- uses: judged_feed_items
SELECT feed_id, item_no, verdict, bad_fields FROM judged_feed_items
