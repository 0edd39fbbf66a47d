SELECT id, min(effective_date) AS effective_date FROM effective_dates GROUP BY id
