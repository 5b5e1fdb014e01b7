"""Writers that publish only complete results and never delete existing data."""
