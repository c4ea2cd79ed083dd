"""Readers and writers for drop files, Parquet layers, directory trees and the input tables."""
