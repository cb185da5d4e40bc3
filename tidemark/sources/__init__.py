"""Raw inputs with declared schemas, and small file-system helpers."""
