"""Distributed operators that keep work balanced under key or value skew."""
