"""Data quality audits that report what cleaning changed, dropped or could not detect."""
