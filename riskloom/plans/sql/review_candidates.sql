SELECT * FROM ${evaluation/curve_outlines}
