SELECT file_path, line_no, landed_at, value FROM energy_lines
