SELECT * EXCLUDE (received_at) FROM sales_extract WHERE coalesce(@number{units_sold}, 0) >= 0
