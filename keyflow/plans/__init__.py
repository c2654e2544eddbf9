"""Jobs over the feed tables, one module per feed."""
