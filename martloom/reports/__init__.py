"""Reports built on the product model: the dashboard, sales analysis and inventory planning."""
