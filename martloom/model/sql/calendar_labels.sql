SELECT src_order, sale_date, sale_year_month, sale_year, sale_quarter FROM parsed_sales
