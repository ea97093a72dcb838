"""Reading graph inputs: raw tab-separated line files and typed vertex and edge tables."""
