-- uses: judged_lines
SELECT source_file, line_number, verdict FROM judged_lines
