SELECT stage, dataset, row_count FROM unified_datasets
