SELECT * FROM placed_samples WHERE condition = 'melanoma'
