"""Models trained on the catalogue for missing-value imputation, product matching and recommendation."""
