"""Writers: partitioned record folders, payload and header files, exports, side effects."""
