SELECT r.file_id, r.record_no, list_resize(r.cells, len(h.cells), '') AS cells
FROM file_records r JOIN file_records h ON h.file_id = r.file_id AND h.record_no = 0
WHERE r.record_no > 0
