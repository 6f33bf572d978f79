"""Named jobs: each reads the catalog tables under a storage root and runs one operator plan."""
