SELECT file_path, line_no, raw_line, defect AS reason
FROM decoded_lines
WHERE issued_at IS NULL AND taken AND defect <> 'blank'
