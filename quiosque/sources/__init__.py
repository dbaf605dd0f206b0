"""Raw-zone schemas, typed table reads and staged-file loads."""
