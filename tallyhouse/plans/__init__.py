"""The star schema: models defined as DataFrame transformations, and the dependencies between them."""
