SELECT * EXCLUDE (file_year, line_no), file_year FROM $stream_land_lines
