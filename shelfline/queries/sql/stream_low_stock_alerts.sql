-- The readings with which a product became low on stock.
-- uses: stock_steps
SELECT row_id, upc, scraped_at, stock, previous_stock FROM stock_steps WHERE became_low
