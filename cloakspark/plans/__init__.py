"""Dataset recipes and the export and upsert jobs built from them."""
