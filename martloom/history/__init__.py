"""Historical data: catalog revisions, late-arriving sales and recurring stock counts."""
