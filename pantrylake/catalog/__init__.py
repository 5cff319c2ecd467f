"""Product catalogue: barcode record staging, logical products, and audits of the brand and name key."""
