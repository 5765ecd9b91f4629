-- The characters that trimming removes.
SELECT array_to_string(list_transform(
    range(9, 14) || [32, 160, 5760] || range(8192, 8203) || [8232, 8233, 8239, 8287, 12288, 65279],
    lambda code: chr(code::INT)), '') AS blanks
