"""Reports built on the silver layer and the star schema."""
