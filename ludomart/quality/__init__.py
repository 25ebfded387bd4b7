"""Data quality: validation rules, column coverage, rejected rows and collector health."""
