"""Read-only audits of the source, the watermark and the star schema."""
