"""Training-data operators: clean, de-duplicate, label, mix, pack and search text collections."""
