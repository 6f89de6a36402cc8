-- uses: patched_catalog
SELECT * EXCLUDE (object_type) FROM patched_catalog WHERE patches > 0
