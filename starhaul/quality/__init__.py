"""Data quality: post-refresh checks and deeper audits of staging and the star schema."""
