"""The daily Bronze, Silver and Gold pipeline and its individual stages."""
