-- While nobody writes to the source, the extract equals a plain snapshot.
-- uses: source_snapshot
SELECT * FROM source_snapshot
