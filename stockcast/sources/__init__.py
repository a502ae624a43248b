"""Readers, column-role binding and the versioned dataset store."""
