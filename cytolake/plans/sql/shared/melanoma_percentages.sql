-- What the melanoma charts are drawn from.
SELECT * FROM placed_cells WHERE condition = 'melanoma' AND response IS NOT NULL AND hundredths IS NOT NULL
