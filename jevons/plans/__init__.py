"""Published jobs: price indexes, checks, cleaning and catalogue flows, composed from operators."""
