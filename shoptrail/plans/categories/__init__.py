"""Category rankings, conversion rates and frequent pattern mining."""
